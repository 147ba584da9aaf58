-- The crawl lines as read back from text files: a CR right before the line feed ends the line.
SELECT regexp_replace(line, '\r$', '') AS value FROM link_lines
