SELECT * EXCLUDE (delivered) FROM described_users WHERE NOT delivered
