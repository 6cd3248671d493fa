SELECT section, position, date, carbon_intensity, cfe FROM report_sections WHERE kind = 'converted'
