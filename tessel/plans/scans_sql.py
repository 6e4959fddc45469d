"""Reference SQL (DuckDB dialect) for the scan listing, over a view named ``image_files``."""

FOLDER_LISTING = """
WITH named AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM image_files)
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, left(name, length(name) - 4) AS stem
FROM named WHERE ends_with(upper(name), '.TIF')
"""
