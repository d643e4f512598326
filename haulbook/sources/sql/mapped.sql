SELECT mapped_to FROM rule_lists WHERE list_name = $1 AND rule_lists.entry = $2
