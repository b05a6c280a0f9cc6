SELECT *
FROM ${current_users}
WHERE greatest(length(user_id), length(ip)) <= 64 AND greatest(length(user_agent), 0) <= 1024
