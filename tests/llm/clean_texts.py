"""Clean prose in many scripts, written for the tests: everyday sentences without repeats."""

CLEAN_TEXTS = {
    "el": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης. Το πρωί η αγορά γεμίζει κόσμο που ψάχνει φρέσκα ψάρια, λαχανικά και ζεστό ψωμί. Οι ψαράδες επιστρέφουν από τη θάλασσα πριν ανατείλει ο ήλιος, ενώ τα παιδιά περπατούν προς το σχολείο. Το χειμώνα βρέχει συχνά, όμως το καλοκαίρι το νησί είναι ξηρό και φωτεινό.",
    "ru": "Все люди рождаются свободными и равными в своём достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства. Утром рынок заполняется людьми, которые ищут свежую рыбу, овощи и тёплый хлеб. Рыбаки возвращаются с моря до восхода солнца, а дети идут в школу. Зимой здесь часто идёт снег, зато летом остров сухой и светлый. Вечером соседи собираются во дворе, пьют чай и рассказывают старые истории о далёких городах. Библиотека открыта каждый день, кроме понедельника, и туда приходят студенты, чтобы готовиться к экзаменам. Мой дедушка построил этот дом своими руками, когда ему было всего двадцать пять лет. Поезд отправляется ровно в семь часов, поэтому лучше купить билет заранее. Врач посоветовал больше гулять, меньше волноваться и пить достаточно воды. В новом музее показывают картины местных художников, а вход для школьников бесплатный. Мы долго спорили о том, какую музыку включить на празднике, но в конце концов выбрали песни нашей молодости.",
    "hy": "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ ու իրավունքներով։ Նրանք ունեն բանականություն ու խիղճ և միմյանց պետք է եղբայրաբար վերաբերվեն։ Առավոտյան շուկան լցվում է մարդկանցով, որոնք փնտրում են թարմ ձուկ, բանջարեղեն և տաք հաց։ Երեխաները գնում են դպրոց, իսկ ծնողները՝ աշխատանքի։ Ձմռանը հաճախ ձյուն է գալիս, բայց ամռանը լեռները կանաչ են ու լուսավոր։",
    "he": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג איש ברעהו ברוח של אחווה. בבוקר השוק מתמלא באנשים שמחפשים דגים טריים, ירקות ולחם חם. הדייגים חוזרים מן הים לפני הזריחה, והילדים הולכים לבית הספר. בחורף יורד גשם לעתים קרובות, אבל בקיץ האי יבש ומואר. בערב השכנים יושבים בחצר, שותים תה ומספרים סיפורים ישנים על ערים רחוקות. הרכבת יוצאת בדיוק בשבע, ולכן כדאי לקנות כרטיס מראש.",
    "ar": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء. في الصباح يمتلئ السوق بالناس الذين يبحثون عن السمك الطازج والخضروات والخبز الساخن. يعود الصيادون من البحر قبل شروق الشمس، بينما يمشي الأطفال إلى المدرسة. في الشتاء تمطر كثيرا، لكن الجزيرة في الصيف جافة ومشرقة. وفي المساء يجلس الجيران في الفناء ويشربون الشاي ويحكون قصصا قديمة عن مدن بعيدة.",
    "fa": "تمام افراد بشر آزاد به دنیا می‌آیند و از لحاظ حیثیت و حقوق با هم برابرند. همه دارای عقل و وجدان هستند و باید نسبت به یکدیگر با روح برادری رفتار کنند. صبح‌ها بازار پر از مردمی می‌شود که دنبال ماهی تازه، سبزی و نان گرم می‌گردند. ماهیگیران پیش از طلوع خورشید از دریا برمی‌گردند و بچه‌ها به مدرسه می‌روند. زمستان‌ها زیاد باران می‌بارد، ولی تابستان جزیره خشک و روشن است. شب همسایه‌ها در حیاط چای می‌نوشند و قصه‌های قدیمی تعریف می‌کنند.",
    "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। सुबह बाज़ार लोगों से भर जाता है जो ताज़ी मछली, सब्ज़ियाँ और गरम रोटी ढूँढते हैं। मछुआरे सूरज निकलने से पहले समुद्र से लौट आते हैं, जबकि बच्चे पैदल स्कूल जाते हैं। सर्दियों में अक्सर बारिश होती है, लेकिन गर्मियों में द्वीप सूखा और उजला रहता है।",
    "bn": "সমস্ত মানুষ স্বাধীনভাবে সমান মর্যাদা এবং অধিকার নিয়ে জন্মগ্রহণ করে। তাঁদের বিবেক এবং বুদ্ধি আছে; সুতরাং সকলেরই একে অপরের প্রতি ভ্রাতৃত্বসুলভ মনোভাব নিয়ে আচরণ করা উচিত। সকালে বাজার মানুষে ভরে যায়, তারা তাজা মাছ, সবজি আর গরম রুটি খোঁজে। জেলেরা সূর্য ওঠার আগে সমুদ্র থেকে ফিরে আসে, আর শিশুরা হেঁটে স্কুলে যায়। শীতকালে ঠান্ডা পড়ে, কিন্তু গ্রীষ্মে দ্বীপটি শুকনো ও উজ্জ্বল থাকে।",
    "ta": "மனிதப் பிறவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும் உரிமைகளிலும் சமமானவர்கள். அவர்கள் நியாயத்தையும் மனச்சாட்சியையும் இயற்பண்பாகப் பெற்றவர்கள். அவர்கள் ஒருவருடனொருவர் சகோதர உணர்வுப் பாங்கில் நடந்துகொள்ளல் வேண்டும். காலையில் சந்தை மக்களால் நிரம்புகிறது; அவர்கள் புதிய மீன், காய்கறிகள், சூடான ரொட்டி ஆகியவற்றைத் தேடுகிறார்கள். குழந்தைகள் பள்ளிக்கு நடந்து செல்கிறார்கள்.",
    "te": "ప్రతిపత్తిస్వత్వముల విషయమున మానవులెల్లరును జన్మతః స్వతంత్రులును సమానులును నగుదురు. వారు వివేదనాంతఃకరణ సంపన్నులగుటచే పరస్పరము భ్రాతృభావముతో వర్తింపవలయును. ఉదయం బజారు జనంతో నిండిపోతుంది. పిల్లలు నడిచి బడికి వెళ్తారు, పెద్దలు పనికి వెళ్తారు.",
    "ka": "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი და ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით. დილით ბაზარი ივსება ხალხით, რომელიც ეძებს ახალ თევზს, ბოსტნეულს და ცხელ პურს. ბავშვები სკოლაში მიდიან, მშობლები კი სამსახურში. ზამთარში ხშირად თოვს, მაგრამ ზაფხულში მთები მწვანე და ნათელია.",
    "am": "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል። ጠዋት ገበያው በሰዎች ይሞላል። ልጆች ወደ ትምህርት ቤት ይሄዳሉ፣ ወላጆች ደግሞ ወደ ሥራ ይሄዳሉ። በክረምት ብዙ ዝናብ ይዘንባል፣ በበጋ ግን ፀሐይ ትወጣለች።",
    "th": "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ ต่างมีเหตุผลและมโนธรรม และควรปฏิบัติต่อกันด้วยเจตนารมณ์แห่งภราดรภาพ ตอนเช้าตลาดเต็มไปด้วยผู้คน ที่มองหาปลาสด ผัก และขนมปังร้อน ชาวประมงกลับจากทะเลก่อนพระอาทิตย์ขึ้น ส่วนเด็ก ๆ เดินไปโรงเรียน ในฤดูหนาวอากาศเย็นสบาย แต่ในฤดูร้อนเกาะนี้แห้งและสว่าง ตอนเย็นเพื่อนบ้านนั่งดื่มชา และเล่าเรื่องเก่าเกี่ยวกับเมืองที่ห่างไกล รถไฟออกตอนเจ็ดโมงตรง จึงควรซื้อตั๋วล่วงหน้า",
    "ko": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다. 아침이면 시장은 신선한 생선과 채소, 따뜻한 빵을 찾는 사람들로 가득 찬다. 어부들은 해가 뜨기 전에 바다에서 돌아오고 아이들은 걸어서 학교에 간다. 겨울에는 눈이 자주 오지만 여름에는 섬이 건조하고 밝다. 저녁이 되면 이웃들은 마당에 모여 차를 마시며 먼 도시에 관한 옛이야기를 나눈다. 기차는 정확히 일곱 시에 출발하므로 표를 미리 사는 것이 좋다.",
    "ja": "すべての人間は、生まれながらにして自由であり、 かつ、尊厳と権利とについて平等である。 人間は、理性と良心とを授けられており、 互いに同胞の精神をもって行動しなければならない。 朝になると市場は新鮮な魚や野菜、温かいパンを探す人々でいっぱいになる。 漁師は日の出前に海から戻り、 子どもたちは歩いて学校へ行く。 冬は雪がよく降るが、 夏の島は乾いていて明るい。 夕方には近所の人が庭に集まり、 お茶を飲みながら遠い町の昔話をする。 電車は七時ちょうどに出るので、 切符は早めに買ったほうがよい。 図書館は月曜日を除いて毎日開いており、 学生が試験の準備に訪れる。",
    "zh": "人人生而自由， 在尊严和权利上一律平等。 他们赋有理性和良心， 并应以兄弟关系的精神相对待。 早晨，市场里挤满了寻找鲜鱼、蔬菜和热面包的人。 渔民在日出之前从海上回来， 孩子们步行去学校。 冬天经常下雪， 但夏天岛上干燥而明亮。 傍晚，邻居们聚在院子里喝茶， 讲述关于遥远城市的古老故事。 火车七点整出发， 所以最好提前买票。 图书馆除星期一外每天开放， 学生们来这里准备考试。 医生建议多散步、少担心、多喝水。 新博物馆展出本地画家的作品， 中小学生可以免费参观。",
}
