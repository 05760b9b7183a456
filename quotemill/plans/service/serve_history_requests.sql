SELECT request_id, position, label, price FROM answers
