SELECT unnest(['sentiment_correctness', 'schema_compliance', 'topics_relevance']) AS judge
