(
  SELECT *, CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(published_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN published_at
                                    ELSE published_at || '+00:00' END AS TIMESTAMPTZ) END AS published_ts
  FROM {current} c
)
