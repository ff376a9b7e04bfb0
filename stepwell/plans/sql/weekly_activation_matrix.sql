WITH merchants AS (
    SELECT * FROM (${export_merchants}) WHERE channel IN ('Search Ads', 'Direct Visit', 'Short Video', 'Podcast Spot')
)
SELECT week AS week_start, max(tenths) FILTER (channel = 'Search Ads') / 10 AS search_ads,
       max(tenths) FILTER (channel = 'Direct Visit') / 10 AS direct_visit,
       max(tenths) FILTER (channel = 'Short Video') / 10 AS short_video,
       max(tenths) FILTER (channel = 'Podcast Spot') / 10 AS podcast_spot
FROM (${weeks_of_merchants}) GROUP BY week
