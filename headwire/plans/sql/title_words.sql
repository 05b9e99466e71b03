-- An expression: the lower-case runs of letters and digits in title.
[lower(run) FOR run IN regexp_extract_all(title, '[\p{L}\p{N}]+')]
