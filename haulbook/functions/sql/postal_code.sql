repeat('0', 8 - length({{digits $1}})) || {{digits $1}}
