-- Each close against that of the calendar day before.
SELECT today.*, today.close / eve.close AS ratio, ln(today.close / eve.close) AS log_return
FROM daily_closes AS today JOIN daily_closes AS eve ON today.symbol = eve.symbol AND today.day = eve.day + 1
