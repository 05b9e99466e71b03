-- An expression: the ISO time in published_raw, cut to milliseconds.
CASE WHEN regexp_full_match(
       published_raw, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
     THEN date_trunc('millisecond', TRY_CAST(published_raw AS TIMESTAMPTZ))
END
