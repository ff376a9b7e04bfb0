SELECT filter_id AS ds, m.* EXCLUDE (ds)
FROM (${view_channels}) JOIN (${export_merchants}) m USING (channel)
WHERE (business_types IS NULL OR business_type IS NULL OR list_contains(business_types, business_type))
  AND (devices IS NULL OR device IS NULL OR list_contains(devices, device))
  AND (seller_types IS NULL OR seller_type IS NULL OR list_contains(seller_types, seller_type))
