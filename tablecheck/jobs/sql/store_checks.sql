SELECT c.*, r.rule_name FROM check_config c LEFT JOIN rule_catalog r ON r.rule_id = c.rule_id
