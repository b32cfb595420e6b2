SELECT * FROM analytics_facts WHERE PaymentMethod = 'Credit Card'
