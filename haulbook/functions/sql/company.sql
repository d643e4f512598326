repeat('0', 2 - length({{without_float_suffix $1}})) || {{without_float_suffix $1}}
