-- Every line with the suffix appended.
SELECT seq, line || '_suffix' AS out FROM text_lines
