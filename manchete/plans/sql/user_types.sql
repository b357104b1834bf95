SELECT unnest(['Logged', 'Non-Logged']) AS user_type
