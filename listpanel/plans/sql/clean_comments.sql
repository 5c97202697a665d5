SELECT * FROM feed_comments WHERE NOT list_contains(${null_tokens}, remarks_cont)
