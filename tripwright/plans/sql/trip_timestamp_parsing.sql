SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes, source_file, file_row_number FROM staged
