-- Every rate row, with its month as a date where the text names one.
SELECT *,
       CASE WHEN regexp_full_match(month, '[0-9]{4}-(0?[1-9]|1[0-2])')
            THEN make_date(try_cast(month[:4] AS INTEGER), try_cast(month[6:] AS INTEGER), 1)
       END AS month_date
FROM fx_rates
