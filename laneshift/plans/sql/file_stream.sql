-- Every non-null line, as read from the watched folder.
SELECT line AS value FROM text_lines WHERE line IS NOT NULL
