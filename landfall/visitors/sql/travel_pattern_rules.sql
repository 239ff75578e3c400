WITH baskets AS (
    SELECT
        list_filter(
            ['i94addr=' || i94addr, 'i94mode=' || i94mode, 'i94port=' || i94port,
                'i94res=' || i94res, 'i94visa=' || i94visa],
            lambda item: item IS NOT NULL
        ) AS basket,
        count(*) AS n
    FROM entries
    GROUP BY ALL
),
itemsets AS (
    SELECT items, sum(n)::BIGINT AS n
    FROM (
        SELECT list_filter(basket, lambda item, i: (subset >> (i - 1)) & 1 = 1) AS items, n
        FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS subset FROM baskets)
    )
    GROUP BY items
    HAVING sum(n) * 500 >= (SELECT sum(n) FROM baskets)
)
SELECT
    array_to_string(given.items, '|') AS antecedent,
    consequent,
    whole.n AS entries,
    whole.n / given.n AS confidence,
    whole.n / given.n / (further.n / (SELECT sum(n) FROM baskets)) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM itemsets) AS whole
JOIN itemsets AS given ON given.items = list_filter(whole.items, lambda item: item <> consequent)
JOIN itemsets AS further ON further.items = [consequent]
WHERE whole.n * 2 >= given.n
