-- The loan applications, each with its income if that is a whole number.
SELECT *, CASE WHEN regexp_full_match(applicant_income_000s, ' *[+-]?[0-9]+ *')
               THEN try_cast(applicant_income_000s AS INTEGER) END AS income
FROM loan_application
