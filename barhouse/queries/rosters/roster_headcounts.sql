-- uses: roster_lists
SELECT payload_id, received_at, stated_number, len(people)::INT AS listed_people,
       list_unique(list_transform(people, lambda person: person.craft))::INT AS crafts,
       used_fallback, stated_number = listed_people AS agrees
FROM roster_lists
