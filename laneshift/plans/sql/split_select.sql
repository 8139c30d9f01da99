-- Every delivery labelled even or odd by seq.
SELECT DISTINCT ON (seq) seq, CASE WHEN seq % 2 = 0 THEN 'even' ELSE 'odd' END AS label FROM passes
