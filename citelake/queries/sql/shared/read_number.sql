-- An expression: a raw number cut toward zero, or null if it is unreadable.
CASE
  WHEN regexp_full_match($raw, '\s*[+-]?\d+\s*') THEN try_cast(regexp_replace($raw, '\s', '', 'g') AS BIGINT)
  WHEN regexp_full_match($raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    THEN try_cast(trunc(try_cast(regexp_replace($raw, '\s', '', 'g') AS DOUBLE)) AS BIGINT)
END
