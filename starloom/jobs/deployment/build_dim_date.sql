-- The days of 2022 with their attributes and numbers of facts.
SELECT data_date, year(data_date)::SMALLINT AS year, month(data_date)::SMALLINT AS month,
       strftime(data_date, '%b') AS month_name, day(data_date)::SMALLINT AS day_of_mon,
       strftime(data_date, '%w') AS day_of_week, week(data_date)::SMALLINT AS week_of_year,
       dayofyear(data_date)::SMALLINT AS day_of_year, count(business_run_date) AS fact_rows
FROM (SELECT DATE '2022-01-01' + range::INT AS data_date FROM range(365))
LEFT JOIN fact_contact ON business_run_date = data_date
GROUP BY data_date
