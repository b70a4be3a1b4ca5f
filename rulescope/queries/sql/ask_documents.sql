-- uses: file_answers
SELECT * EXCLUDE (was_passed) FROM file_answers WHERE was_passed
