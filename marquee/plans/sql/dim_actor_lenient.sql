-- needs: dim_actor_lenient
SELECT * FROM dim_actor_lenient
