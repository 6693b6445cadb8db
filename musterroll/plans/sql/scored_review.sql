-- The review with the number of issue flags that each row has set.
-- uses: dq_review
SELECT *,
       length(replace(has_name_issues || has_email_issues || has_dob_issues || has_nino_issues || has_address_issues,
                      'N', ''))::INTEGER AS issues
FROM dq_review
