-- Each message once.
SELECT DISTINCT * FROM play_feed
