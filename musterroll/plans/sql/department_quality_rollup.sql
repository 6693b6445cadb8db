-- uses: scored_review, department_members
WITH RECURSIVE subtrees (root, organization_id) AS (
    SELECT organization_id, organization_id FROM hr_departments
    UNION
    SELECT root, child.organization_id
    FROM subtrees JOIN hr_departments child ON child.parent_organization_id = subtrees.organization_id
), staff AS (
    SELECT * FROM department_members JOIN scored_review USING (person_id)
)
SELECT root AS organization_id, name AS department_name,
       count(DISTINCT subtrees.organization_id) AS subtree_departments,
       count(DISTINCT person_id) AS total_records,
       count(DISTINCT person_id) FILTER (issues > 0) AS records_with_issues,
       (20000 * (total_records - records_with_issues) // nullif(total_records, 0) + 1) // 2 / 100 AS quality_score
FROM subtrees LEFT JOIN staff USING (organization_id) JOIN hr_departments top ON top.organization_id = root
GROUP BY root, name
