SELECT * FROM compromise_report
