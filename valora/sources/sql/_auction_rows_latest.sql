-- Each (source_file, row_no) of the auction rows once, in its latest delivery.
SELECT source_file, row_no, arg_max(cells, loaded_at) AS cells, max(loaded_at) AS loaded_at
FROM auction_rows
GROUP BY source_file, row_no
