-- Each stored document with its text, which is null if the bytes are not UTF-8.
SELECT file_name[:-5] AS document_number, try(decode(content)) AS full_text
FROM regulation_files
WHERE ends_with(file_name, '.pdf') AND octet_length(content) > 0
