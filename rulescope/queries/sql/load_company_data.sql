SELECT table_name, column_name,
    figures[1] AS row_count, figures[1] - figures[2] AS null_count, figures[3] AS distinct_count
FROM (
    SELECT 'company_index' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM company_index)
    UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'company_characteristics', *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM company_characteristics
    )
    UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sec_report_index', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM sec_report_index)
    UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
)
