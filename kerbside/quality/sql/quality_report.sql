-- uses: silver_quality_report, gold_quality_report
SELECT * FROM silver_quality_report UNION ALL SELECT * FROM gold_quality_report
