upper({{trimmed coalesce($1, '')}})
