SELECT county_code, county_name, loan_purpose_name, count(*) AS n_applications, count(income) AS n_with_income,
       avg(income) AS mean_income_000s, median(income::DOUBLE) AS median_income_000s
FROM {{loan_incomes}}
GROUP BY ALL
