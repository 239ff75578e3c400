SELECT * FROM published_rows WHERE starts_with(report, 'jan2016_')
