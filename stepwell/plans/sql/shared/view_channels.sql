SELECT f.*, c.channel
FROM saved_filters f, (SELECT DISTINCT channel FROM merchant_export WHERE channel IS NOT NULL) c
WHERE NOT list_contains([len(channels), len(business_types), len(devices), len(seller_types)], 0)
  AND (channels IS NULL OR list_contains(channels, c.channel))
