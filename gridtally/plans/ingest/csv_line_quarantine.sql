SELECT file_path, line_no, reason, line_text FROM validated_lines WHERE reason IS NOT NULL
