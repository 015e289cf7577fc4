-- Every course with the key of its segment.
SELECT semester_key, category,
       CAST(CASE category
           WHEN 'Biblical Related' THEN 330
           WHEN 'Hebrew Related' THEN 327
           WHEN 'Young Learners' THEN 1044
           WHEN 'Popular Languages' THEN 2083
           WHEN 'Coding' THEN 652
           ELSE -1
       END AS BIGINT) AS segment_key
FROM dim_semester
