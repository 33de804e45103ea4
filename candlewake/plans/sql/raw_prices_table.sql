SELECT file_path, time_text, o, h, l, c, v FROM ($csv_by_position)
