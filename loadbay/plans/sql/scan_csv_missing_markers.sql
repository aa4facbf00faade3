WITH usable AS (
    SELECT *, {{missing_markers}} AS markers
    FROM {{csv_records}}
    WHERE dataset = 'loan_application'
    QUALIFY bool_and(len(fields) <= len(header)) OVER (PARTITION BY file_id)
), marked AS (
    SELECT file_id, header, [if(list_contains(markers, f), NULL, f) FOR f IN fields] AS fields FROM usable
)
SELECT file_id,
       fields[list_position(header, 'loan_purpose_name')] AS loan_purpose_name,
       fields[list_position(header, 'county_name')] AS county_name,
       fields[list_position(header, 'county_code')] AS county_code,
       fields[list_position(header, 'applicant_ethnicity')] AS applicant_ethnicity,
       fields[list_position(header, 'applicant_sex_name')] AS applicant_sex_name,
       fields[list_position(header, 'applicant_income_000s')] AS applicant_income_000s
FROM marked
