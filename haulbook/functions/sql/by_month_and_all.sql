SELECT *, unnest([strftime(day, '%Y-%m'), 'all']) AS period
FROM {{$1}}
