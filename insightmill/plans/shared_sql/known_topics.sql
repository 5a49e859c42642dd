SELECT unnest(['product_quality', 'service', 'price', 'atmosphere']) AS topic
