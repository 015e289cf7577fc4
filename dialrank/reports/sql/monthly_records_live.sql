-- uses: monthly_records_by_language
SELECT * FROM monthly_records_by_language
WHERE s IN ('Biblical Related', 'Hebrew Related') AND l IN ('English', 'Spanish')
