SELECT * FROM analytics_facts
