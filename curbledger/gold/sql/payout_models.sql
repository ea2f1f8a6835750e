SELECT unnest(['assignment', 'precision']) AS model
