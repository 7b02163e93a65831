"""Web addresses labelled for training the URL filter, all made up for this purpose.

Unwanted are sites for gambling, pornography, pills, loans, pirated software, fakes,
scams and link spam. Wanted is everything else: news, schools, public offices, clubs,
shops, software, travel and people's own pages. Both have the same kinds of paths.
"""

from __future__ import annotations

UNWANTED = """
bestbetting24.com/register/bonus            royal-casino-online.net/slots/free-spins   sportbets-today.com/odds/football
luckyjackpot.club/en/play                   pokerroom-vip.com/tournaments              online-roulette.biz/how-to-win.html
gamblingking.net/welcome-bonus              bingo-cash-prizes.co/join                  slotmachines777.com/games/12
wager-big.com/live                          betwinner-tips.info/2021/04/tips           megacasinos.example.com/en/148
casinobonus-codes.com/daily                 livecasino-blackjack.net/vip               bonus-spins.co/slots/new
hotsexcams.tv/live/girls                    xxx-porn-videos.com/watch?v=12             adultdating-tonight.com/signup
escort-girls-city.net/profiles/88           freeporntube.biz/category/teens            naked-webcams.com/room/5
erotic-stories-xxx.org/story/17             sexchat-hookup.com/en/start                milf-tube.net/videos/page/3
nudepics-gallery.com/album/9                fetish-cams.net/index.html                 swingers-hookups.com/local
cheapviagra-pills.com/order                 online-pharmacy-noprescription.net/buy     cialis-discount.biz/cart
buy-steroids-online.com/products            dietpills-miracle.com/lose-weight-fast     generic-meds24.net/catalog/pills
weightloss-secret.info/one-weird-trick      male-enhancement-pills.com/offer           xanax-overnight.net/checkout
payday-loans-fast.com/apply                 instantcash-loan.net/no-credit-check       badcredit-loans24.com/apply/now
quickmoney-lender.com/en/apply              debt-relief-now.biz/free-quote             easy-credit-approval.net/start
crypto-doubler.io/deposit                   bitcoin-profit-system.com/join             forex-robot-millionaire.com/free
getrichquick-online.net/earn                binary-options-signals.com/vip             earnmoney-fromhome.biz/start-now
free-iphone-giveaway.com/claim              win-giftcards.net/survey/1                 youarewinner-prize.com/claim?id=4
claim-your-reward.info/step1                lottery-winners-intl.com/notice            free-giftcard-generator.net/amazon
crackedsoftware-download.com/keygen         warez-full.net/games/cracked               torrent-movies-free.to/download/15
serialkeys-activator.com/windows            free-fullversion-crack.net/download        piratestream-hd.com/watch/22
nulled-scripts.biz/themes                   mod-apk-unlimited.com/coins-hack           hack-cheats-generator.net/gems
replica-watches-shop.com/rolex              fakehandbags-outlet.net/sale               cheap-designer-replicas.com/bags
luxury-replicas24.biz/watches               fake-id-documents.net/order                cheapjerseys-wholesale.com/nfl
buy-backlinks-cheap.com/packages            seo-rank-booster.net/links                 buyfollowers-likes.com/instagram
traffic-exchange-bot.com/signup             linkfarm-directory.biz/submit              spamlinks.info/page/12
adclick-tracker.com/click?id=7              popunder-ads.net/serve/banner              affiliate-clicks.biz/go/offer
banner-popups.net/ads/44                    trackads-server.com/pixel                  doorway-redirect.info/go
essay-writing-cheap.com/order-now           fakediploma-store.com/buy                  psychic-love-spells.net/cast
verify-account-login.info/secure/update     paypal-security-alert.net/signin           bank-account-suspended.com/verify
password-reset-urgent.info/login            free-virus-scan-alert.com/download         computer-infected-warning.net/call
"""

WANTED = """
city-library.org/opening-hours              riverside-school.edu/teachers/contact      thegazette.com/2021/04/election-results
gardenersclub.org/roses/pruning             mountain-hiking.net/trails/north-ridge     dailyherald.co/sports/football/report
history-museum.org/exhibitions/rome         astronomy.university.edu/lectures/12       countyhospital.org/departments/surgery
bakery-miller.com/bread                     kitchen-recipes.net/soup/tomato            weatherstation.info/forecast/tuesday
python-tutorials.dev/lists/sorting          softwaredocs.io/api/reference.html         opensource-maps.org/download/tiles
linux-kernel-notes.net/memory               webdesign-studio.com/portfolio             code-review.dev/pull/17
chess-club.org/openings/sicilian            birdwatching.net/species/heron             football-league.com/table/2021
swimmingclub-north.org/training             tennis-academy.com/courses                 cycling-routes.net/coast/35
parliament.gov/committees/transport         taxoffice.gov/forms/income                 townhall-westfield.gov/permits
court-records.gov/cases/2020                employment-agency.gov/benefits/apply       police-department.gov/contact
village-church.org/services                 charity-water.org/projects/kenya           redcross-volunteers.org/donate
symphony-orchestra.com/concerts/may         theatre-royal.co/tickets/hamlet            jazz-records.net/albums/1959
poetry-magazine.org/issue/44                bookshop-corner.com/novels/new             literary-review.net/essays/translation
filmfestival-lake.com/programme             photography-blog.net/landscape/fog         watercolour-painting.com/lessons
physics-journal.org/articles/gravity        chemistry-notes.edu/acids/ph.html          biology-teacher.net/cells/mitosis
economics-institute.org/papers/trade        mathematics-archive.org/proofs/primes      climate-research.org/data/ice-cores
railway-timetable.com/stations/central      airport-northport.com/arrivals             harbour-ferries.net/tickets
hotel-seaview.com/rooms                     travel-diary.net/norway/fjords             camping-forest.com/map
furniture-workshop.com/tables/oak           shoes-and-boots.com/winter                 bicycle-repair.net/brakes/adjust
electricians-guild.org/safety               plumbing-supplies.com/pipes/copper         hardware-store.net/tools/hammers
familydoctor-clinic.com/vaccinations        dental-practice.net/appointments           nursing-college.edu/admissions
mothers-forum.net/sleep/newborn             pets-and-vets.com/dogs/vaccines            horse-riding.org/stables
insurance-advice.org/home/storm             savingsbank-valley.com/branches            accounting-basics.net/ledger/entries
johnsmith-writes.net/2019/thoughts          annas-notebook.com/about                   the-other-side.org/letters
stadtbibliothek.de/ausstellung/natur        gartenbau-verein.de/termine                tageszeitung-nord.de/politik/12
wetterdienst.de/vorhersage/morgen           volkshochschule.de/kurse/sprachen          rezepte-kueche.de/suppen/linsen
mairie-valmont.fr/services/ecole            journal-du-soir.fr/culture/livres          cuisine-facile.fr/recettes/tarte
musee-des-arts.fr/expositions               randonnees-alpes.fr/sentiers/42            universite-lyon.fr/cours/histoire
noticias-del-dia.es/deportes/futbol         escuela-primaria.es/horarios               cocina-casera.es/recetas/arroz
ayuntamiento-sol.es/tramites                biblioteca-central.es/catalogo             viajes-montana.es/rutas/norte
"""

# Addresses that say nothing of their site are wanted.
_PLAIN = [f"{host}{path}" for host in ("example.com", "example.net", "www.example.org", "site.net") for path in ("", "/", "/index.html", "/en/148", "/page/12")]


def _varied(url: str) -> list[str]:
    """The address, and its site under other endings, so that an ending alone says nothing."""
    host, _, path = url.partition("/")
    name = host.rpartition(".")[0]
    return [url, *(f"{name}.{ending}/" for ending in ("com", "net", "org", "info")), f"www.{name}.example.com/{path}", f"{name}.example.net/{path}"]


LABELLED_URLS = [(url, label) for label, urls in ((1, UNWANTED), (0, WANTED)) for own in urls.split() for url in _varied(own)]
LABELLED_URLS += [(url, 0) for url in _PLAIN]
