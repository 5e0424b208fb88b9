SELECT source_file, file_row_number, dq_issue FROM staged
