-- The phrases that call for each of the assistant's tools, the most specific tool first.
FROM (VALUES
    (1, 'get_related_filings', 'what did they file|10-k|8-k|filings'),
    (2, 'get_industry_impact', 'which companies|who is affected|what tickers'),
    (3, 'analyze_trends', 'how many|count|trends|compare agencies')
) routes (priority, tool, cues)
