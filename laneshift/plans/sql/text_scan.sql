-- Every non-null line, as a text file read back.
SELECT line AS value FROM text_lines WHERE line IS NOT NULL
