-- uses: roster_lists
SELECT payload_id, place::INT AS position, people[place].name AS name, people[place].craft AS craft,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message, used_fallback
FROM roster_lists, unnest(range(1, len(people) + 1)) AS places(place)
