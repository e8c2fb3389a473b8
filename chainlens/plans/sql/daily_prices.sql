-- uses: chain
SELECT rate_date, usd_rate FROM prices
