select c.file_name, c.delivered_at, c.line_no, c.line, c.reason
from checked_lines c join latest_delivery l using (file_name, delivered_at)
where c.reason is not null and (suffix(c.file_name, 'M') or suffix(c.file_name, 'F'))
