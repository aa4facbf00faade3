SELECT grouping(loan_purpose_name, applicant_ethnicity, applicant_sex_name)::INTEGER AS rolled_up,
       loan_purpose_name, applicant_ethnicity, applicant_sex_name, count(*) AS n_applications,
       count(income) AS n_with_income, coalesce(sum(income), 0)::BIGINT AS total_income_000s
FROM {{loan_incomes}}
GROUP BY CUBE (loan_purpose_name, applicant_ethnicity, applicant_sex_name)
HAVING count(*) > 0
