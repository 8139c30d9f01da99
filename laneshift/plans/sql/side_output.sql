-- Odd seq to the main branch, even to the side branch.
SELECT DISTINCT ON (seq) seq, CASE WHEN seq % 2 = 1 THEN 'main' ELSE 'side' END AS branch FROM passes
