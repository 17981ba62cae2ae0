SELECT id, event_id FROM cdc_log WHERE table_name = 'account_profiles' AND operation = 'UPDATE'
