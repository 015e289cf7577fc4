-- The view's rows of the named segments, with the key in place of the segment's name.
-- uses: keyed_kpi_view
SELECT * REPLACE (segment_key AS segment) FROM keyed_kpi_view WHERE segment_key <> -1
