-- uses: dimension_by_date
SELECT * EXCLUDE (as_of) FROM dimension_by_date QUALIFY as_of = max(as_of) OVER ()
