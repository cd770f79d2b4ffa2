-- Each stored day and plan version with its price; null where pricing fails.
-- Uses: day_versions AS to_price, with_prices
FROM with_prices
