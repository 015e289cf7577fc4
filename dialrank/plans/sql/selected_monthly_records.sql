-- The monthly records of the default selection.
-- uses: monthly_records_by_language
SELECT *, rc IN ('R1', 'R2', 'R3', 'R4') AS is_ranked
FROM monthly_records_by_language
WHERE m BETWEEN '2024-04' AND '2025-03' AND l IN ('English', 'Spanish')
