SELECT DISTINCT strftime(sale_day, '%Y%m%d')::INT AS date_key, sale_day AS full_date,
    year(sale_day)::INT AS year, quarter(sale_day)::INT AS quarter, month(sale_day)::INT AS month,
    rpad(monthname(sale_day), 9, ' ') AS month_name, day(sale_day)::INT AS day,
    isodow(sale_day)::INT AS weekday, rpad(dayname(sale_day), 9, ' ') AS weekday_name,
    isodow(sale_day) > 5 AS is_weekend, now AS load_date
FROM sales JOIN registry USING (branch_key), run
