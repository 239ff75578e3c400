SELECT 'jul2016_visitors_by_origin' AS report, i94cit, i94visa, count(*) AS arrivals
FROM entries
WHERE month = DATE '2016-07-01'
GROUP BY i94cit, i94visa
