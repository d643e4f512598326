SELECT entry FROM rule_lists WHERE list_name IN ($1)
