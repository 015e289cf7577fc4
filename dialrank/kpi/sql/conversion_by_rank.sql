-- uses: conversion_by_market_and_rank
SELECT * EXCLUDE (segment, language_name)
FROM conversion_by_market_and_rank
WHERE segment = 'Hebrew Related' AND language_name = 'Spanish'
ORDER BY rank_calls NULLS FIRST
